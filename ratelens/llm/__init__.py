"""Training-corpus preparation: filtering, deduplication, mixing, sharding and tokenisation of text documents."""
