-- uses: overlaid_catalog
WITH shop_products AS (SELECT * FROM overlaid_catalog)
SELECT p.*, hot_score, opportunity_score FROM shop_products p JOIN ({product_scores}) USING (product_id)
