"""Jobs binding the operators to stored tables; each takes (spark, base_folder)."""
