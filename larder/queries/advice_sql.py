"""DuckDB SQL for the recommendations."""

from larder.functions.vocabulary import BANNED_BY_DIET
from larder.queries.clustering_sql import NEAREST_CLUSTERS
from larder.queries.nutrition_sql import NUTRITION_TABLE

_BANNED_KEYWORD_VALUES = ", ".join(
    f"('{diet}', '{'|'.join(keywords)}')" for diet, keywords in BANNED_BY_DIET.items()
)

RECOMMENDATIONS = f"""
    WITH placed AS MATERIALIZED (
             SELECT DISTINCT fdc_id, description, nutritional_cluster, cluster_name, calories_final, protein,
                             protein_per_100cal
             FROM ({NUTRITION_TABLE}) JOIN ({NEAREST_CLUSTERS}) USING (fdc_id)
             WHERE calories_final > 0 AND calories_final <= 900 AND protein_pct BETWEEN 0 AND 100),
         goals AS (SELECT 'bulking' AS goal, protein AS score, * FROM placed
                   WHERE regexp_matches(cluster_name, 'High Calorie|High Protein')
                   UNION ALL
                   SELECT 'slimming', protein_per_100cal, * FROM placed WHERE contains(cluster_name, 'Low Calorie')),
         labels AS (SELECT fdc_id, string_agg(ingredients, ' ') AS ingredients
                    FROM branded_food WHERE ingredients != '' GROUP BY fdc_id),
         diets AS (SELECT fdc_id, 'any' AS diet FROM placed
                   UNION ALL
                   SELECT fdc_id, diet FROM placed JOIN labels USING (fdc_id)
                   JOIN (VALUES {_BANNED_KEYWORD_VALUES}) AS bans(diet, banned)
                       ON NOT regexp_matches(lower(concat(description, ' ', ingredients)), banned))
    SELECT goal, diet, fdc_id, row_number() OVER (PARTITION BY goal, diet ORDER BY score DESC, fdc_id) AS place,
           score, description, nutritional_cluster, cluster_name, calories_final, protein
    FROM goals JOIN diets USING (fdc_id)"""
