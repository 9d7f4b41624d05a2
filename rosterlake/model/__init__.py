"""DataFrame transformations for the data model: cleaning rules, dimensions, facts and history."""
