with scoped as (
  select * from source_table_catalog s
  where not exists (select 1 from (select table_schema, table_name from sync_plan where excluded) x where x.table_schema = s.table_schema and x.table_name = s.table_name)
),
missing as (
  select distinct table_schema, table_name from scoped s
  where not exists (select 1 from dest_table_catalog d where d.table_schema = s.table_schema and d.table_name = s.table_name)
),
compared as (
  select table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from source_column_catalog c
  where not exists (select 1 from (select table_schema, table_name from sync_plan where excluded) x where x.table_schema = c.table_schema and x.table_name = c.table_name)
    and not exists (select 1 from missing m where m.table_schema = c.table_schema and m.table_name = c.table_name)
),
drift as (
  select distinct table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from compared s
  where not exists (
    select 1 from dest_column_catalog d
    where d.table_schema = s.table_schema and d.table_name = s.table_name and d.column_name = s.column_name
      and d.ordinal_position = s.ordinal_position and d.column_type = s.column_type and d.column_key = s.column_key
      and d.column_default is not distinct from s.column_default)
)
select r.table_schema, r.table_name, r.column_name, d.column_name is null as absent,
       case when d.column_name is null then null else r.ordinal_position <> d.ordinal_position end as position_changed,
       case when d.column_name is null then null else r.column_type <> d.column_type end as type_changed,
       case when d.column_name is null then null else r.column_key <> d.column_key end as key_changed,
       case when d.column_name is null then null else r.column_default is distinct from d.column_default end as default_changed
from drift r left join dest_column_catalog d
  on d.table_schema = r.table_schema and d.table_name = r.table_name and d.column_name = r.column_name
