"""Table operators of the analysis: space, sales, metrics, recommendations, reports, segments."""
