select cast(isoyear(date '2024-12-30') * 100 + week(date '2024-12-30') as integer) as current_week, '2024-12-30' as date_column,
       (select count(*) from ledger_src where cast(isoyear(posted_on) * 100 + week(posted_on) as integer) = cast(isoyear(date '2024-12-30') * 100 + week(date '2024-12-30') as integer)) as lines
