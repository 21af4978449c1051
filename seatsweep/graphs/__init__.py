"""Graph analyses of teams and tools: seat sharing, tool stack similarity and tool switches."""
