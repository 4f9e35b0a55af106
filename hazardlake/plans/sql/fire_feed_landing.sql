-- Every feed row with its product, message fields, acquisition instant and event key.
with {fire_rows}
select fetch_id, row_no, product, latitude, longitude,
       case when product like 'VIIRS%' then bright_ti4 else brightness end as brightness,
       scan, track, acq_date, cast(acq_time as varchar) as acq_time, satellite, confidence, version,
       cast("type" as varchar) as "type", daynight,
       coalesce(cast(latitude as varchar), 'nan') || ',' || coalesce(cast(longitude as varchar), 'nan') as location,
       acq_datetime, event_key
from rows_
