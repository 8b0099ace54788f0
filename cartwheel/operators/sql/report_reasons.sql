'spam', 'inappropriate', 'counterfeit', 'defective', 'misleading', 'prohibited'
