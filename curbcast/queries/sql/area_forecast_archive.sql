-- uses: area_matches
SELECT payload_id, step, time, tdry, precip, crit, comm_pick, bucket.taxis, bucket.d_hr_cab, bucket.d_mile,
       bucket.d_min, bucket.rides, bucket.d_ride, bucket.avged_over
FROM area_matches
