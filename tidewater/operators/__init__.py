"""General table operators that know nothing about retail."""
