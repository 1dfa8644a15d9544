"""Flight-delay analytics on PySpark: cleaning, delay reports, a delay model and live scoring."""
