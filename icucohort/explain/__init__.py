"""Model explanation: sampled Shapley values as a Spark job."""
