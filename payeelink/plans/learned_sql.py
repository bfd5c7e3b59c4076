"""Expected results of the jobs that evaluate scores against verdicts, in DuckDB SQL."""

from payeelink.plans.common_sql import score, trigrams

SCORED_VERDICTS = f"""
SELECT * EXCLUDE (a, b),
       {score("2 * len(list_intersect(a, b))", "greatest(len(a) + len(b), 1)")} AS score
FROM (SELECT r.*, {trigrams("src_company_name_raw")} AS a, {trigrams("childcompanyname")} AS b
      FROM match_reviews r JOIN entity_master USING (childcompanyid) WHERE is_match IS NOT NULL)
"""

PRECISION_AND_RECALL = f"""
SELECT threshold::INT AS threshold,
       count(*) FILTER (score >= threshold AND is_match) AS true_positives,
       count(*) FILTER (score >= threshold AND NOT is_match) AS false_positives,
       count(*) FILTER (score < threshold AND is_match) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM range(50, 101) t(threshold)
LEFT JOIN (FROM ({SCORED_VERDICTS}) WHERE src_company_name_raw IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY src_company_name_raw, childcompanyid
                                      ORDER BY reviewed_at DESC, review_id DESC) = 1) ON true
GROUP BY 1
"""

# Isotonic regression by the max-min formula: the fit at a score is the maximum, over all range
# starts at or below it, of the minimum match rate over all range ends at or above it.
CALIBRATED_SCORES = f"""
WITH bins AS (
         SELECT score, count(*) AS reviews, count(*) FILTER (is_match) AS matches,
                sum(reviews) OVER (ORDER BY score) AS reviews_so_far,
                sum(matches) OVER (ORDER BY score) AS matches_so_far
         FROM ({SCORED_VERDICTS}) GROUP BY 1),
     stretches AS (
         SELECT e.*, min((e.matches_so_far - s.matches_so_far + s.matches)
                         / (e.reviews_so_far - s.reviews_so_far + s.reviews))
                     OVER (PARTITION BY s.score ORDER BY e.score DESC) AS lowest
         FROM bins s JOIN bins e ON s.score <= e.score)
SELECT score, reviews, matches, max(lowest) AS match_probability FROM stretches GROUP BY 1, 2, 3
"""
