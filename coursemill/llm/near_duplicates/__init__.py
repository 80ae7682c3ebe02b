"""Near-duplicate detection on word shingles with a MinHash LSH forest."""
