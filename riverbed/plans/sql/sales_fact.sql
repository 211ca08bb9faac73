-- Sales fact.
{star_schema}
SELECT * FROM fa
