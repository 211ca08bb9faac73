-- Distinct category, subcategory, product name.
{star_schema}
SELECT DISTINCT category, subcategory, product_name FROM dp
