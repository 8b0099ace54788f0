'item_liked', 'item_ordered', 'item_clicked', 'item_rated', 'item_viewed', 'item_reported',
'item_saved'
