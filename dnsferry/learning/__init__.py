"""Models trained on the logs. Training and scoring both run on Spark, and trained models are persisted."""
