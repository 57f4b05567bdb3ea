"""The five fraud rules, the evidence behind their hits, and stricter variants for investigators."""
