-- Latest record of every (partition, key) of the quake topic; tombstones remove the key.
select "partition", "key", "offset", "value" from (
  select "partition", decode("key") as "key", "offset", decode("value") as "value",
         row_number() over (partition by "partition", "key" order by "offset" desc) as rn
  from topic_records where topic = 'earthquakes' and "key" is not null)
where rn = 1 and "value" is not null
