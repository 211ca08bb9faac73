-- Trip facts with start-hour weather.
{bike_facts}
SELECT * FROM fa
