select table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from source_column_catalog c
where not exists (select 1 from (select table_schema, table_name from sync_plan where excluded) x where x.table_schema = c.table_schema and x.table_name = c.table_name)
