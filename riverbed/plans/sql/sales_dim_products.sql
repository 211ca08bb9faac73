-- Product dimension.
{star_schema}
SELECT * FROM dp
