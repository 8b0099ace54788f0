SELECT event_id, topic, date, ${broken_rules} AS violations FROM ${flat_raw}
