"""URL popularity: live and historical rankings, ranking revisions and traffic spikes."""
