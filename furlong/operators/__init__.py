"""DataFrame operators: cleaning, history features, race metrics, scoring metrics and summaries."""
