"""Tables, builds and reports of the lake, each a DataFrame plan over the inputs."""
