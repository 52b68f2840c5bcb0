"""Preparation of training text for language models: deduplication of passages,
lines and documents, quality, toxicity and URL filters, decontamination,
sharding and tokenization, each as a Spark job over tables of documents."""
