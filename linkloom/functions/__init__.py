"""Column expressions for titles, wiki markup, link markers, tokens and labels."""
