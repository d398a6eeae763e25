"""Text corpus preparation for language models: extraction, filtering, deduplication, mixing and tokenisation."""
