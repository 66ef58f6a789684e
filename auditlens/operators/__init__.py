"""DataFrame-to-DataFrame operators: enrichment, detections, series, reports."""
