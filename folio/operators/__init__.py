"""DataFrame operators: text statistics, rankings, snapshot statistics, ratings and sketches."""
