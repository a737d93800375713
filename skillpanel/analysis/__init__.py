"""Labour-market analyses. Functions take raw tables; ``jobs`` runs them on an input directory."""
