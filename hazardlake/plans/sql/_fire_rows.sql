-- Fire feed rows with product, fetch time, acquisition instant and event key.
rows_ as (
  select d.*, f.product, f.fetched_at,
         case when d.acq_time is not null and d.acq_time >= 0 and d.acq_time <= 9999
                   and d.acq_time // 100 <= 23 and d.acq_time % 100 <= 59
                   and regexp_full_match(d.acq_date, '\d{4}-\d{2}-\d{2}')
              then try_strptime(d.acq_date || ' ' || lpad(cast(d.acq_time as varchar), 4, '0') || ' +0000',
                                '%Y-%m-%d %H%M %z') end as acq_datetime,
         coalesce(d.acq_date, 'nan') || '_' || coalesce(cast(d.acq_time as varchar), 'nan') || '_'
           || coalesce(cast(d.latitude as varchar), 'nan') || '_' || coalesce(cast(d.longitude as varchar), 'nan')
           as event_key
  from fire_detections d left join fire_fetches f using (fetch_id)
)
