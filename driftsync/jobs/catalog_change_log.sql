with t1 as (select distinct table_schema, table_name from source_table_catalog),
t2 as (select distinct table_schema, table_name from table_catalog_later where server = 'source'),
kept as (select * from t1 intersect select * from t2),
c1 as (select * from source_column_catalog semi join kept using (table_schema, table_name)),
c2 as (select * from column_catalog_later semi join kept using (table_schema, table_name) where server = 'source'),
v1 as (
  select table_schema, table_name, column_name, 'ordinal_position' as attribute, cast(ordinal_position as varchar) as v from c1
  union all select table_schema, table_name, column_name, 'column_type', column_type from c1
  union all select table_schema, table_name, column_name, 'column_key', column_key from c1
  union all select table_schema, table_name, column_name, 'column_default', column_default from c1
),
v2 as (
  select table_schema, table_name, column_name, 'ordinal_position' as attribute, cast(ordinal_position as varchar) as v from c2
  union all select table_schema, table_name, column_name, 'column_type', column_type from c2
  union all select table_schema, table_name, column_name, 'column_key', column_key from c2
  union all select table_schema, table_name, column_name, 'column_default', column_default from c2
)
select 'table_added' as change, table_schema, table_name, null as column_name, null as attribute, null as old_value, null as new_value from (select * from t2 except select * from t1)
union all select 'table_dropped', table_schema, table_name, null, null, null, null from (select * from t1 except select * from t2)
union all select 'column_added', table_schema, table_name, column_name, null, null, null from c2 anti join c1 using (table_schema, table_name, column_name)
union all select 'column_dropped', table_schema, table_name, column_name, null, null, null from c1 anti join c2 using (table_schema, table_name, column_name)
union all select 'column_changed', table_schema, table_name, column_name, attribute, v1.v, v2.v
from v1 join v2 using (table_schema, table_name, column_name, attribute) where v1.v is distinct from v2.v
