-- Feed rows whose date and HHMM time form no valid instant.
select fetch_id, row_no, acq_date, acq_time
from fire_detections
where not (acq_time is not null and acq_time >= 0 and acq_time <= 9999
           and acq_time // 100 <= 23 and acq_time % 100 <= 59
           and try_strptime(acq_date, '%Y-%m-%d') is not null
           and regexp_full_match(acq_date, '\d{4}-\d{2}-\d{2}'))
   or acq_time is null or acq_date is null
