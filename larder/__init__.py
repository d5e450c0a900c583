"""Larder: food-composition analytics on Spark, from raw deliveries to a validated classifier."""
