"""Document embedding, nearest-neighbour search and retrieval-based question answering."""
