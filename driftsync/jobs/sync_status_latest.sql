with d as (select distinct * from sync_log),
r as (select *, row_number() over (partition by table_schema, table_name order by run_id desc) as rn from d)
select table_schema, table_name, run_id, status, finished_at, rows_inserted, rows_updated,
  (select max(run_id) from d where d.table_schema = r.table_schema and d.table_name = r.table_name and d.status = 'committed') as last_committed_run
from r where rn = 1
