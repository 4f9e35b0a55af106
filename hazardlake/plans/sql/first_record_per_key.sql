-- Lowest-offset record of every key of one topic.
select "key", "offset", "value" from (
  select decode("key") as "key", "offset", decode("value") as "value",
         row_number() over (partition by "key" order by "offset") as rn
  from topic_records where topic = '{topic}' and "key" is not null)
where rn = 1
