"""Models trained on tweets: classifiers, forecasts, topics and keyword suggestions."""
