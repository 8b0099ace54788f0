WITH contents AS ${basket_contents}
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets,
    count(*) / a.item_baskets AS confidence_ab, count(*) / b.item_baskets AS confidence_ba,
    count(*) * (SELECT max(basket) FROM contents) / (a.item_baskets * b.item_baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.basket = b.basket AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.item_baskets, b.item_baskets
HAVING count(*) >= 2
