"""The retail model: star build, quality suite, reports, jobs and loads."""
