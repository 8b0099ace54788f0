-- The parsed records of the default subscription.
SELECT * FROM ${parsed_log} WHERE regexp_full_match(topic, 'item_.*')
