"""Social network analytics on Spark: profiles, friendships and page visits."""
