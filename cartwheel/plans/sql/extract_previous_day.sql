SELECT * FROM ${flat_raw} WHERE date = DATE '2025-03-09'
