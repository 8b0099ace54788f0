SELECT *, ceil(row_count / 1000)::BIGINT AS files, least(row_count, 1000) AS largest_file
FROM ${raw_table_bootstrap}
