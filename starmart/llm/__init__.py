"""Jobs that prepare text, embeddings and chat logs for training language models."""
