-- Casual and member rides per month.
{bike_facts}
SELECT month, count(*) FILTER (WHERE member_casual = 'casual') AS non_member_count,
       avg(trip_duration) FILTER (WHERE member_casual = 'casual') AS avg_non_member_tripduration,
       count(*) FILTER (WHERE member_casual = 'member') AS member_count,
       avg(trip_duration) FILTER (WHERE member_casual = 'member') AS avg_member_tripduration
FROM fa GROUP BY month
