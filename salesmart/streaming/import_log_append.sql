-- Every distinct import-log record, keyed by log_id, with its note as text.
select log_id, note from (
  select distinct partition, "offset", json_extract_string(key, '$.payload.log_id') as log_id,
         json_extract_string(value, '$.payload.after.note') as note
  from change_records where topic = 'shop_staging.import_log' and value is not null)
