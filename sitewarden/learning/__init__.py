"""Models trained on the tables: forecasts, classifiers, segments, topics and rater effects."""
