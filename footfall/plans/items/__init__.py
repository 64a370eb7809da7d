"""Item popularity: live rankings, ranking history and ranking variants."""
