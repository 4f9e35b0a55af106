with {features}
select poll_id, fetched_at, position, id, place, magnitude, magType, "time", time_str, longitude, latitude,
       depth, tsunami, sig, "type", status, gap, rms, updated
from valid
