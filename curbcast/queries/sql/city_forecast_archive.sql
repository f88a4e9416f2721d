-- uses: city_matches
SELECT payload_id, step, time, tdry, precip, crit, bucket.taxis, bucket.d_hr_cab, bucket.d_mile, bucket.d_min,
       bucket.rides, bucket.d_ride, bucket.avged_over
FROM city_matches
