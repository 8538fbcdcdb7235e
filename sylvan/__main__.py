"""``python -m sylvan <cells path> <features path> [quarantine path]``:
print the ten zones with the highest canopy share."""

from sylvan.plans.canopy import main

if __name__ == "__main__":
    main()
