-- Customer dimension.
{star_schema}
SELECT * FROM dc
