"""What every layer needs of the cluster: the session, its file system and its shared folder."""
