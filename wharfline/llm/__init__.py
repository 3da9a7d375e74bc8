"""Operations on text corpora for language-model training: deduplication, mixing, filtering, packing and search."""
