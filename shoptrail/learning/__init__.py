"""Models trained on the clickstream: rankings, attribution, predictions and recommendations."""
