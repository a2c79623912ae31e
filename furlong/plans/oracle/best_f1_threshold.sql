WITH {{labelled}}
{{pr_curve}}
done AS (SELECT 1)
SELECT method, threshold, f1, precision, recall, accuracy FROM best
