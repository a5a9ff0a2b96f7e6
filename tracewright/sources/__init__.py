"""Readers: Kafka-shaped topics, replay text files and variant description files."""
