"""Embedding, clustering and nearest-neighbor search over chunks."""
