"""DataFrame-in, DataFrame-out operators: hourly and store aggregations, rankings, validation, previews."""
