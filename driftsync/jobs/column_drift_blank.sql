with src_link as (
  select distinct c.* from (select distinct table_schema, table_name from source_table_catalog) t
  join source_column_catalog c on c.table_schema = t.table_schema and c.table_name = t.table_name
),
dst_link as (
  select distinct c.* from (select distinct table_schema, table_name from dest_table_catalog) t
  join dest_column_catalog c on c.table_schema = t.table_schema and c.table_name = t.table_name
),
missing_linked as (
  select distinct table_schema, table_name from src_link s
  where not exists (select 1 from dst_link d where d.table_schema = s.table_schema and d.table_name = s.table_name)
)
select distinct table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from src_link s
where not exists (select 1 from missing_linked m where m.table_schema = s.table_schema and m.table_name = s.table_name)
  and not exists (
    select 1 from dst_link d
    where d.table_schema = s.table_schema and d.table_name = s.table_name and d.column_name = s.column_name
      and d.ordinal_position = s.ordinal_position and d.column_type = s.column_type and d.column_key = s.column_key
      and coalesce(d.column_default, '') = coalesce(s.column_default, ''))
