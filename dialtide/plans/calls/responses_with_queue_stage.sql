SELECT *,
       CASE WHEN keyword IS NULL THEN 'unknown'
            WHEN keyword = 'unknown' THEN 'unknown_vicinity'
            WHEN keyword <> 'transit' THEN keyword
            WHEN regexp_matches(ivr, 'transit.partner|none', 'is') THEN 'start_end_transit'
            WHEN regexp_matches(ivr, 'accept.vicinity.no.waypoint', 'is') THEN 'accept_start_transit'
            ELSE 'transit_vicinity' END AS queue_stage
FROM (
    SELECT *, [
        word
        FOR word IN ['nor', 'start_trip_vicinity', 'end_trip_vicinity', 'start_trip', 'end_trip',
                     'end_job', 'accept_vicinity', 'transit', 'unknown']
        IF queue_name ILIKE '%' || word || '%'
    ][1] AS keyword
    FROM {{placed_responses}}
)
