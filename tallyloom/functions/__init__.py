"""Column expressions for money, timestamps and Kafka message formats."""
