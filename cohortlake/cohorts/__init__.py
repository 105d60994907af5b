"""Cross-source views: unified patient records, patient profiles and the high-risk cohort."""
