"""DuckDB SQL for the queries over the score log."""

PREDICTIONS = """
    SELECT *, list_max(probabilities) AS confidence,
           (list_position(probabilities, confidence) - 1)::INT AS predicted_cluster,
           predicted_cluster = nutritional_cluster AS is_correct
    FROM (SELECT DISTINCT * FROM score_log)
    WHERE nutritional_cluster IS NOT NULL AND len(probabilities) > 0
      AND len([p FOR p IN probabilities IF isfinite(p)]) = len(probabilities)"""

_METRIC_CTES = f"""
    WITH scored AS MATERIALIZED ({PREDICTIONS}),
         classes AS (SELECT model_name, nutritional_cluster AS class FROM scored
                     UNION SELECT model_name, predicted_cluster FROM scored),
         pairs AS (SELECT model_name, nutritional_cluster AS true_cluster, predicted_cluster, count(*) AS count
                   FROM scored GROUP BY ALL),
         by_class AS (SELECT model_name, class, count(*) FILTER (nutritional_cluster = class) AS t,
                             count(*) FILTER (predicted_cluster = class) AS p,
                             count(*) FILTER (predicted_cluster = class AND is_correct) AS c,
                             coalesce(c / nullif(p, 0), 0) AS exactness, coalesce(c / nullif(t, 0), 0) AS recall,
                             coalesce(2 * exactness * recall / nullif(exactness + recall, 0), 0) AS f1_score
                      FROM classes JOIN scored USING (model_name) GROUP BY model_name, class),
         outcomes AS (SELECT model_name, unnest(['all', IF(is_correct, 'correct', 'incorrect')]) AS outcome, confidence
                      FROM scored)"""

METRICS_SUMMARY = f"""{_METRIC_CTES}
    SELECT model_name,
           unnest(['Accuracy', 'Precision', 'Recall', 'F1-Score', 'Cohen''s Kappa', 'Matthews Correlation']) AS metric,
           unnest([sum(c) / sum(t), sum(exactness * t) / sum(t), sum(recall * t) / sum(t), sum(f1_score * t) / sum(t),
                   (sum(c) * sum(t) - sum(t * p)) / nullif(sum(t) * sum(t) - sum(t * p), 0),
                   coalesce((sum(c) * sum(t) - sum(t * p))
                            / nullif(sqrt((sum(t) * sum(t) - sum(p * p)) * (sum(t) * sum(t) - sum(t * t))), 0), 0)
           ]) AS value
    FROM by_class GROUP BY model_name"""

CLASS_REPORT = f"""{_METRIC_CTES}
    SELECT model_name, class::VARCHAR AS label, exactness AS "precision", recall, f1_score, t::DOUBLE AS support
    FROM by_class
    UNION ALL SELECT model_name, 'macro avg', avg(exactness), avg(recall), avg(f1_score), sum(t)
              FROM by_class GROUP BY model_name
    UNION ALL SELECT model_name, 'weighted avg', sum(exactness * t) / sum(t), sum(recall * t) / sum(t),
                     sum(f1_score * t) / sum(t), sum(t) FROM by_class GROUP BY model_name
    UNION ALL SELECT model_name, 'accuracy', share, share, share, share
              FROM (SELECT model_name, avg(is_correct::INT) AS share FROM scored GROUP BY model_name)"""

CONFUSION_MATRIX = f"""{_METRIC_CTES}
    SELECT model_name, true_cluster, predicted_cluster, coalesce(pairs.count, 0) AS count,
           coalesce(pairs.count, 0) / sum(pairs.count) OVER (PARTITION BY model_name, true_cluster) AS row_share
    FROM classes AS a (model_name, true_cluster) JOIN classes AS b (model_name, predicted_cluster) USING (model_name)
    LEFT JOIN pairs USING (model_name, true_cluster, predicted_cluster)"""

MISCLASSIFIED_PAIRS = f"""{_METRIC_CTES}
    SELECT pairs.*, 100 * count / t AS percentage
    FROM pairs JOIN by_class ON pairs.model_name = by_class.model_name AND true_cluster = class
    WHERE true_cluster != predicted_cluster"""

ERROR_PATTERNS = f"""{_METRIC_CTES}
    SELECT model_name, true_cluster, predicted_cluster,
           row_number() OVER (PARTITION BY model_name
                              ORDER BY count DESC, true_cluster, predicted_cluster)::INT AS place,
           count AS errors, 100 * count / sum(count) OVER (PARTITION BY model_name) AS pct_of_errors
    FROM pairs WHERE true_cluster != predicted_cluster QUALIFY place <= 10"""

CONFIDENCE_STATISTICS = f"""{_METRIC_CTES}
    SELECT model_name, outcome, count(confidence) AS predictions, 100 * count(confidence) / total AS percentage,
           avg(confidence) AS mean_confidence, median(confidence) AS median_confidence,
           min(confidence) AS min_confidence, max(confidence) AS max_confidence
    FROM (SELECT model_name, count(*) AS total, unnest(['all', 'correct', 'incorrect']) AS outcome
          FROM scored GROUP BY model_name)
    LEFT JOIN outcomes USING (model_name, outcome) GROUP BY model_name, outcome, total"""

CONFIDENCE_HISTOGRAMS = f"""{_METRIC_CTES},
         axes AS (SELECT model_name, outcome, IF(outcome = 'all', 50, 30) AS bins,
                         IF(min(confidence) = max(confidence), 0.5, 0)::DOUBLE AS margin,
                         min(confidence) - margin AS lo, max(confidence) + margin AS hi
                  FROM outcomes GROUP BY model_name, outcome),
         binned AS (SELECT model_name, outcome, confidence,
                           least(floor((confidence - lo) / (hi - lo) * bins), bins - 1)::INT AS bin
                    FROM outcomes JOIN axes USING (model_name, outcome))
    SELECT model_name, outcome, bin, lo + bin * (hi - lo) / bins AS bin_start,
           lo + (bin + 1) * (hi - lo) / bins AS bin_end, count(confidence) AS predictions
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM axes) LEFT JOIN binned USING (model_name, outcome, bin)
    GROUP BY ALL"""

LOW_CONFIDENCE = f"""
    SELECT score_id, model_name, fdc_id, description, nutritional_cluster, predicted_cluster, confidence
    FROM ({PREDICTIONS}) WHERE confidence < 0.5"""

LEADERBOARD = f"""
    SELECT model_name, row_number() OVER (ORDER BY val_accuracy DESC, model_name)::INT AS place, train_accuracy,
           val_accuracy, train_accuracy - val_accuracy AS overfitting,
           CASE WHEN overfitting > 0.1::DOUBLE THEN 'overfitting' WHEN overfitting < 0.05::DOUBLE THEN 'good'
                WHEN overfitting IS NOT NULL THEN 'ok' END AS verdict,
           CASE WHEN place = 1 THEN on_test END AS test_accuracy
    FROM (SELECT model_name, avg(is_correct::INT) FILTER (data_split = 'train') AS train_accuracy,
                 avg(is_correct::INT) FILTER (data_split = 'validation') AS val_accuracy,
                 avg(is_correct::INT) FILTER (data_split = 'test') AS on_test
          FROM ({PREDICTIONS}) GROUP BY model_name)
    WHERE val_accuracy IS NOT NULL"""

# AUC is computed from the rank sum of the positives, as in the Mann-Whitney U test.
ROC_CURVES = f"""
    WITH cases AS (SELECT model_name, (generate_subscripts(probabilities, 1) - 1)::INT AS class_id,
                          unnest(probabilities) AS threshold, nutritional_cluster FROM ({PREDICTIONS})),
         ranked AS (SELECT *, nutritional_cluster = class_id AS hit, dense_rank() OVER down AS point_no,
                           count(*) FILTER (hit) OVER down AS true_positives,
                           count(*) FILTER (NOT hit) OVER down AS false_positives,
                           (rank() OVER down + count(*) OVER down) / 2 AS mid_rank
                    FROM cases WINDOW down AS (PARTITION BY model_name, class_id ORDER BY threshold DESC)),
         areas AS (SELECT model_name, class_id, nullif(max(true_positives), 0) AS p,
                          nullif(max(false_positives), 0) AS n,
                          1 - (sum(mid_rank) FILTER (hit) - p * (p + 1) / 2) / p / n AS auc
                   FROM ranked GROUP BY model_name, class_id),
         means AS (SELECT model_name, avg(auc) AS macro_auc FROM areas GROUP BY model_name)
    SELECT DISTINCT model_name, class_id, point_no, threshold, true_positives, false_positives,
           true_positives / p AS true_positive_rate, false_positives / n AS false_positive_rate, auc, macro_auc
    FROM ranked JOIN areas USING (model_name, class_id) JOIN means USING (model_name)"""

SUSPECT_LABELS = """
    WITH usable AS (SELECT DISTINCT score_id, model_name, fdc_id, nutritional_cluster, probabilities FROM score_log
                    WHERE data_split IN ('validation', 'test')
                      AND nutritional_cluster BETWEEN 0 AND len(probabilities) - 1
                      AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = len(probabilities)),
         chances AS (SELECT * EXCLUDE (probabilities), probabilities[nutritional_cluster + 1] AS label_probability,
                            (generate_subscripts(probabilities, 1) - 1)::INT AS class, unnest(probabilities) AS chance
                     FROM usable),
         rated AS (SELECT *, floor(chance * 1e9 + 0.5)::HUGEINT AS units,
                          sum(units) FILTER (class = nutritional_cluster) OVER per_class AS labelled_units,
                          count(*) FILTER (class = nutritional_cluster) OVER per_class AS labelled
                   FROM chances WINDOW per_class AS (PARTITION BY model_name, class))
    SELECT score_id, model_name, fdc_id, nutritional_cluster, class AS suggested_cluster, label_probability,
           chance AS suggested_probability
    FROM rated WHERE units * labelled >= labelled_units AND units > floor(label_probability * 1e9 + 0.5)
    QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY units DESC, class) = 1"""
